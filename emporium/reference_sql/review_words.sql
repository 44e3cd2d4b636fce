, used AS (
  SELECT review_score, unnest(list_distinct(list_transform(
           regexp_extract_all(review_comment_title || ' ' || review_comment_message, '\p{L}+'), lambda w: lower(w)))) AS word
  FROM s_reviews
)
SELECT word, CAST(count(*) AS BIGINT) AS reviews,
       sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*))) / 100.0 AS avg_review_score
FROM used GROUP BY word
