-- uses: metric_history, metric_stores
SELECT request_id, store_name, lookup_key, metric_value, ts_ms AS updated_ms
FROM state_requests
JOIN metric_stores AS s USING (store_name)
LEFT JOIN metric_history AS h
    ON h.metric_type = s.metric_type AND user_id = lookup_key AND ts_ms <= epoch_ms(requested_at)
WHERE from_ms IS NULL AND to_ms IS NULL
QUALIFY row_number()
    OVER (PARTITION BY request_id ORDER BY ts_ms DESC, source_table DESC, seq DESC) = 1
