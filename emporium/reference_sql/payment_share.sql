SELECT payment_type, upper(substr(payment_type, 1, 1)) || substr(payment_type, 2) AS label, transaction_count,
  ((2 * 10000 * transaction_count + sum(transaction_count) OVER ()) // (2 * sum(transaction_count) OVER ())) / 100.0 AS percent FROM pay_dist
