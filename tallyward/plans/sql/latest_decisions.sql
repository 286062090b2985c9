SELECT account_id, first(escalated ORDER BY reviewed_at DESC, review_id DESC) AS escalated
FROM account_reviews
WHERE escalated IS NOT NULL
GROUP BY account_id
