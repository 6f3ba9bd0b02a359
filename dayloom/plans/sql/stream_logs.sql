-- After the whole log stream: the same rows as the daily index job.
SELECT * FROM ({{index_logs_daily}})
