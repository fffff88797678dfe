-- The cell texts of each page's company table. Of the named entities it knows the common ones.
WITH visible AS (
  SELECT page_id, url, fetched_at,
         regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS page
  FROM listing_pages
), tables AS (
  SELECT *, regexp_extract_all(
           regexp_extract(page, '(?is)<table\s(?:[^>]*\s)?class=["'']'
             || '(?-i:table table-text table-text-left custom-border)["''][^>]*>(.*?)</table>', 1),
           '(?is)<tr\b.*?</tr>')[2:] AS lines
  FROM visible
), lines AS (
  SELECT page_id, url, fetched_at, generate_subscripts(lines, 1) AS row_no, unnest(lines) AS line
  FROM tables
), texts AS (
  SELECT *, [regexp_replace(cell, '<(?:[^>"'']|"[^"]*"|''[^'']*'')*>', '', 'g')
             FOR cell IN regexp_extract_all(line, '(?is)<td\b.*?</td>')] AS escaped
  FROM lines
)
SELECT page_id, url, fetched_at, row_no::INTEGER AS row_no,
       [array_to_string([CASE WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INTEGER)
                              ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>',
                                                 '&quot;': '"', '&nbsp;': chr(160),
                                                 '&oacute;': 'ó'}[piece], piece) END
                         FOR piece IN regexp_extract_all(cell, '&#?\w+;|&|[^&]+')], '')
        FOR cell IN escaped] AS cells
FROM texts
