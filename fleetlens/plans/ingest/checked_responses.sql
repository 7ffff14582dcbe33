-- Numbers under the keys that are read are quoted first, which keeps their spelling.
SELECT *,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed_request'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> if(endpoint = 'things', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
       END AS reason
FROM (SELECT *, if(json_valid(body), regexp_replace(body, '("\w+"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g'),
                   NULL)::JSON AS document
      FROM registry_responses)
