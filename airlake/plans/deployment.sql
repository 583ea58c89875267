WITH sheet_rows AS (
  SELECT DISTINCT ON (workspace_id, row_no) workspace_id, row_no, cells FROM deployment_sheet
),
header_row AS (SELECT workspace_id, min(row_no) AS header_no FROM sheet_rows GROUP BY workspace_id),
header_cells AS (
  SELECT r.workspace_id, g.pos,
         regexp_replace(
           replace(replace(lower(regexp_replace(r.cells[g.pos], '^\s+|\s+$', '', 'g')), 'ß', 'ss'), ' ', '_'),
           '[^\p{L}\p{N}_]', '', 'g') AS header
  FROM sheet_rows r
  JOIN header_row h ON r.workspace_id = h.workspace_id AND r.row_no = h.header_no,
  LATERAL (SELECT unnest(range(1, len(r.cells) + 1)) AS pos) g
),
positions AS (
  SELECT workspace_id,
    max(pos) FILTER (WHERE header = 'serial_number') AS p_serial,
    max(pos) FILTER (WHERE header = 'name') AS p_name,
    max(pos) FILTER (WHERE header = 'start_date') AS p_start,
    max(pos) FILTER (WHERE header = 'end_date') AS p_end,
    max(pos) FILTER (WHERE header = 'city') AS p_city,
    max(pos) FILTER (WHERE header = 'site') AS p_site,
    max(pos) FILTER (WHERE header = 'area') AS p_area,
    max(pos) FILTER (WHERE header = 'floor') AS p_floor,
    max(pos) FILTER (WHERE header = 'room') AS p_room,
    max(pos) FILTER (WHERE header = 'zone') AS p_zone,
    max(pos) FILTER (WHERE header = 'description') AS p_description,
    max(pos) FILTER (WHERE header = 'height') AS p_height,
    max(pos) FILTER (WHERE header = 'comments') AS p_comments,
    max(pos) FILTER (WHERE header = 'person') AS p_person,
    max(pos) FILTER (WHERE header = 'co2_baseline') AS p_baseline
  FROM header_cells GROUP BY workspace_id
),
data_rows AS (
  SELECT r.cells, p.*
  FROM sheet_rows r
  JOIN header_row h ON r.workspace_id = h.workspace_id AND r.row_no > h.header_no
  JOIN positions p ON p.workspace_id = r.workspace_id
)
SELECT
  cells[p_serial] AS serial_number,
  timezone('UTC', timezone('Europe/London',
    CAST(strptime(NULLIF(trim(cells[p_start]), ''), '%d/%m/%Y') AS TIMESTAMP))) AS start_time,
  timezone('UTC', timezone('Europe/London',
    CAST(strptime(NULLIF(trim(cells[p_end]), ''), '%d/%m/%Y') AS TIMESTAMP))) AS end_time,
  cells[p_name] AS verbose_name,
  cells[p_city] AS city, cells[p_site] AS site, cells[p_area] AS area, cells[p_floor] AS floor,
  cells[p_room] AS room, cells[p_zone] AS zone, cells[p_description] AS description,
  CAST(NULLIF(trim(cells[p_height]), '') AS DECIMAL(4, 2)) AS height,
  cells[p_comments] AS comments, cells[p_person] AS person,
  CASE WHEN p_baseline IS NULL THEN CAST(0 AS DECIMAL(9, 4))
       ELSE CAST(NULLIF(trim(cells[p_baseline]), '') AS DECIMAL(9, 4)) END AS co2_baseline
FROM data_rows
