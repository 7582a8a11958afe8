SELECT guid,
       'UPDATE [dwsystem].[dbo].[DWSystemSettings]' || chr(13) || chr(10)
       || 'SET [settings] = N''' || replace(settings, '''', '''''') || '''' || chr(13) || chr(10)
       || 'WHERE [guid] = N''' || replace(coalesce(guid, ''), '''', '''''') || ''';' AS statement
FROM system_settings
WHERE settings IS NOT NULL
