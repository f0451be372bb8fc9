-- uses: stats
SELECT * FROM stats
