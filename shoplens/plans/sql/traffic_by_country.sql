-- Sessions, distinct visitors and revenue per continent and country, with subtotals and a total.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT CASE WHEN grouping(country) = 0 THEN 'country' WHEN grouping(continent) = 0 THEN 'continent' ELSE 'all' END AS level,
       geoNetwork.continent AS continent, geoNetwork.country AS country, count(*) AS sessions,
       count(DISTINCT fullVisitorId) AS visitors, sum(totals.transactionRevenue) / 1000000.0 AS revenue
FROM final GROUP BY ROLLUP (continent, country)
