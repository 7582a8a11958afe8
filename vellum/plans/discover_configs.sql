WITH l AS (SELECT DISTINCT host, path FROM host_files), m AS (
    SELECT host, path || '.config' AS Path
    FROM l
    WHERE lower(regexp_extract(path, '[^\\]*$', 0)) = 'paperloom.dal.dll'
      AND list_bool_or([starts_with(lower(path), r) FOR r IN ['c:\program files (x86)\paperloom\authentication server\', 'c:\program files\paperloom\web\', 'c:\program files\paperloom\background process service\', 'c:\program files\paperloom\server manager\', 'c:\program files (x86)\paperloom\setup components\', 'c:\program files (x86)\paperloom\power tools\']])
)
SELECT DISTINCT m.host, m.Path
FROM m
WHERE EXISTS (SELECT 1 FROM l WHERE l.host = m.host AND lower(l.path) = lower(m.Path))
ORDER BY 1, 2
