-- Each scorable customer's three metrics as rows, in ten-thousandths so that arithmetic stays exact.
SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
       (unnest([recency, frequency, monetary]) * 10000)::HUGEINT AS units
FROM {{customer_metrics}}
WHERE recency IS NOT NULL
