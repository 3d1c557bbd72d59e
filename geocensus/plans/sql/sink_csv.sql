-- uses: flatten_pivot
SELECT * FROM flatten_pivot
