-- uses: eligibility_verdicts, newest_reviews
SELECT DISTINCT username, wallet_username, coalesce(group_type, '-') AS group_type, dwh_insert_timestamp AS reviewed_at
FROM eligibility_verdicts JOIN newest_reviews USING (username)
WHERE verdict = 'eligible'
