-- Hashtag writes still live at as_of (written less than 86,400 s before it).
SELECT hashtag, date, counts, written_at, batch_id FROM hashtag_store WHERE written_at > TIMESTAMPTZ '2026-05-05 11:30:00+00' - INTERVAL 86400 SECOND AND written_at <= TIMESTAMPTZ '2026-05-05 11:30:00+00'
