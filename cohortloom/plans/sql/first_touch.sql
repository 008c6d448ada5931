-- uses: attributed
FROM attributed
