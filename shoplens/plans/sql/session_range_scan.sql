-- Stored session rows with session_date in July 2017, repeats kept.
SELECT fullVisitorId AS visitor_id, date, trafficSource.source AS source, totals.visits AS visits,
       totals.pageviews AS pageviews, totals.bounces AS bounces, totals.transactions AS transactions
FROM ga_sessions
WHERE session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
