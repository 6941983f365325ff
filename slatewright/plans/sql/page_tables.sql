-- Every fetch with the markup of its tables.
SELECT * EXCLUDE (html),
       regexp_extract_all(
           regexp_replace(
               coalesce(html, ''), '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g'
           ),
           '(?is)<table\b.*?</table>'
       ) AS tables,
       len(tables)::INT AS n_tables
FROM raw_pages
