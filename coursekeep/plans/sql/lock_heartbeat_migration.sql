-- Every lock with a heartbeat, taken from its acquisition time where it had none.
SELECT l.vendor, l.run_id, l.acquired_at,
    coalesce(l.heartbeat_at, l.acquired_at) AS heartbeat_at,
    l.heartbeat_at IS NULL AS backfilled
FROM vendor_locks l
