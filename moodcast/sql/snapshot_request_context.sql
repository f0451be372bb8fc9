-- uses: snapshot
SELECT * FROM snapshot
