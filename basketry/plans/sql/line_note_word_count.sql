-- Occurrences of each white-space separated word of the order line notes.
WITH w AS (
  SELECT unnest(regexp_split_to_array(line_note,
      '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM order_lines WHERE line_note IS NOT NULL
)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM w WHERE word <> '' GROUP BY word
