-- Locations that may carry forecast work.
SELECT upper(rtrim(location)) AS location, description, upper(rtrim(status)) AS status, address2
FROM locations
WHERE upper(rtrim(location)) <> 'TWESLOC'
  AND status IS NOT NULL
  AND upper(rtrim(status)) NOT IN ('PLANNED', 'REMOVED', 'SOLD')
