SELECT DISTINCT * FROM calendar_updates
ANTI JOIN (
    SELECT update_id FROM usable_updates
    WHERE changed_at::DATE < (SELECT max(changed_at)::DATE - 90 FROM calendar_updates)
    QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY changed_at DESC, update_id DESC) > 1
) USING (update_id)
