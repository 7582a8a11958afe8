SELECT 'DWTasks' AS SourceTable,
       'Total task count: ' || CAST(count(*) AS VARCHAR) AS "Info and Guids",
       'Tasks where TRYCOUNT > 0: ' || CAST(count(*) FILTER (WHERE coalesce(trycount, 0) > 0) AS VARCHAR) AS Info,
       CAST(NULL AS VARCHAR) AS "Web Connection Name", CAST(NULL AS VARCHAR) AS "Http Root",
       CAST(NULL AS VARCHAR) AS Machine, CAST(NULL AS VARCHAR) AS "Connection Information",
       'DELETE FROM [dwsystem].[dbo].[DWTasks] WHERE [TRYCOUNT] > 0;' AS "Query Text"
FROM task_queue
