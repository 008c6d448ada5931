-- uses: window_members
FROM window_members
