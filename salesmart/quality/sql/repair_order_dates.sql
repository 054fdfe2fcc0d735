-- The first plausible reading of each line's order date, unless that is the usual one.
WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date AS date_text, trim(order_date, ' ') AS bare,
           make_timestamp(epoch_us(entered_at))::DATE AS entered
    FROM raw_orders
), readings AS (
    SELECT *, unnest(range(6)) AS preference,
           unnest(['usual', 'stripped', 'year_first', 'short_year', 'month_first', 'entry_date']) AS method,
           unnest([
               try_strptime(regexp_extract(date_text, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y'),
               try_strptime(regexp_extract(bare, '^(\d\d?/\d\d?/\d{4})( [\d: ]*)?$', 1), '%d/%m/%Y'),
               try_strptime(regexp_extract(bare, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d'),
               try_strptime(regexp_extract(bare, '^(\d\d?/\d\d?/)\d\d$', 1) || '20' || right(bare, 2), '%d/%m/%Y'),
               try_strptime(regexp_extract(bare, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'),
               entered
           ])::DATE AS repaired_date
    FROM lines
)
SELECT row_id, order_id, date_text, repaired_date, method
FROM readings WHERE entered - repaired_date BETWEEN -1 AND 730
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY preference) = 1 AND method <> 'usual'
