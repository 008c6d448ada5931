-- uses: member_detail
FROM member_detail
