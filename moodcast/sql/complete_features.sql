-- uses: complete
SELECT * FROM complete
