-- Every customer's point and quadrant.
SELECT customer_id, recency, monetary, frequency, segment,
       if(recency > 90, if(monetary < 1000, 'At Risk', 'Cannot Lose Them'),
                        if(monetary < 1000, 'Lost / Hibernating', 'Champions')) AS quadrant
FROM {{segment_view}}
