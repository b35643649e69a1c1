-- Work-group codes of the NEWORG list described as workshops.
SELECT DISTINCT upper(rtrim(value)) AS value
FROM alndomain
WHERE upper(trim(domainid)) = 'NEWORG' AND lower(description) LIKE '%workshops%'
