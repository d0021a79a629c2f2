-- One row per entry in the id list of a stored record.
SELECT * EXCLUDE (ids, entries), len(entries) AS entry_count, unnest(entries) AS id,
       CAST(generate_subscripts(entries, 1) AS INTEGER) AS item_no
FROM (SELECT *, string_split(ids, ',') AS entries FROM billing_store)
