-- needs: quality_report
SELECT * FROM quality_report
