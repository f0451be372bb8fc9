-- uses: catalog
SELECT * FROM catalog
