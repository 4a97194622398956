-- uses: newest_reviews
SELECT * FROM newest_reviews WHERE contains(username, 'BETR')
