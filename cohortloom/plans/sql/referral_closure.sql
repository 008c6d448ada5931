-- uses: ancestors
FROM ancestors
