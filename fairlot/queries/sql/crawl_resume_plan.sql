SELECT crawl_id, segment, periodic,
       CASE WHEN complete IS NULL THEN 'start' WHEN NOT complete THEN 'resume' WHEN periodic THEN 'start' ELSE 'skip' END AS decision,
       if(decision = 'start', 1, resume_page) AS start_page
FROM (SELECT *, unnest([false, true]) AS periodic FROM crawl_plan) LEFT JOIN crawl_endings USING (crawl_id, segment)
