-- uses: profile
SELECT * FROM profile
