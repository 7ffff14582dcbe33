-- uses: exported_records
SELECT human_name, position, fields['id'] AS prod_name, response_id
FROM exported_records
WHERE fields['id'] IS NOT NULL
  AND response_id IN (SELECT max(response_id) FROM checked_responses
                      WHERE endpoint = 'sensor' AND human_name IS NOT NULL AND reason IS NULL
                      GROUP BY human_name)
