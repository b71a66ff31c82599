-- Stored session rows whose reporting day starts with '201707', repeats kept.
SELECT fullVisitorId AS visitor_id, date, trafficSource.source AS source, totals.visits AS visits,
       totals.pageviews AS pageviews, totals.bounces AS bounces, totals.transactions AS transactions
FROM ga_sessions
WHERE starts_with(date, '201707')
