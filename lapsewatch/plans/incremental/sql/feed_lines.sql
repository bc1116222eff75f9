-- The feed with each line once.
SELECT DISTINCT * FROM invoice_feed
