-- uses: days
SELECT * FROM days
