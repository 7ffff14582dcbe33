-- uses: fleet_report
SELECT * FROM fleet_report
