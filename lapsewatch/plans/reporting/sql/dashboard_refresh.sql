-- The headline cards with no slicer set.
SELECT *, format('£{:,}', round(total_revenue)::BIGINT) AS total_revenue_text,
       format('£{:,.2f}', avg_customer_revenue) AS avg_customer_revenue_text,
       format('£{:,.2f}', at_risk_revenue) AS at_risk_revenue_text
FROM (
    SELECT sum(monetary) AS total_revenue, count(*) AS total_customers,
           (SELECT avg_customer_revenue FROM {{kpi_summary}}) AS avg_customer_revenue,
           sum(monetary) FILTER (segment_priority BETWEEN 8 AND 10) AS at_risk_revenue,
           coalesce(avg((segment_priority BETWEEN 8 AND 10)::INT), 0) AS at_risk_share
    FROM {{segment_view}}
)
