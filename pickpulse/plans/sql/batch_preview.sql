-- First ten rows of each batch, ordered by every column ascending, nulls first.
SELECT time_stamp, user_id, event_type, batch_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id
    ORDER BY time_stamp NULLS FIRST, user_id NULLS FIRST, user_name NULLS FIRST,
             session_id NULLS FIRST, event_type NULLS FIRST, item NULLS FIRST,
             order_id NULLS FIRST, tote_id NULLS FIRST, quantity NULLS FIRST,
             from_location NULLS FIRST, from_location_zone NULLS FIRST,
             from_warehouse NULLS FIRST, order_line_num NULLS FIRST, remarks NULLS FIRST,
             trolley_id NULLS FIRST, lot NULLS FIRST, company NULLS FIRST) AS rn
  FROM archived_events) WHERE rn <= 10
