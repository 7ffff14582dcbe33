WITH parsed AS (
    SELECT *, if(json_valid(qnwinfo), qnwinfo, NULL)::JSON AS field FROM (SELECT DISTINCT ON (seq) * FROM payloads)
), unwrapped AS (
    SELECT * EXCLUDE (field),
           CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$'
                WHEN json_array_length(field) = 1 AND json_type(field, '$[0]') = 'VARCHAR' THEN field ->> '$[0]'
           END AS reply
    FROM parsed
), coded AS (
    SELECT *, nullif(regexp_extract(reply, '\+QNWINFO:[[:space:]]*"[^"]*","([0-9]{5})",', 1), '') AS plmn_code
    FROM unwrapped
), operator_names (plmn_code, name) AS (
    VALUES ('20801', 'Orange'), ('20810', 'SFR'), ('20815', 'Free'), ('20820', 'Bouygues Telecom'),
           ('21407', 'Movistar'), ('21901', 'T-Mobile'), ('21902', 'Telemach / Tele2'), ('21910', 'A1 / VIP'),
           ('22210', 'Vodafone'), ('22288', 'WindTre / WIND'), ('23420', '3'), ('26201', 'T-mobile'),
           ('50501', 'Telstra'), ('60400', 'Orange'), ('61701', 'my.t mobile'), ('61710', 'Emtel')
)
SELECT coded.*, id AS prod_name, coalesce(name, plmn_code) AS operator, name IS NOT NULL AS is_named,
       time_stamp BETWEEN received_at - INTERVAL 45 DAY AND received_at + INTERVAL 1 HOUR AS is_trusted
FROM coded LEFT JOIN operator_names USING (plmn_code)
