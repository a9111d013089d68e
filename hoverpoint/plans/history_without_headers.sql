-- Every history row except repeated header lines.
SELECT * FROM signal_history WHERE NOT coalesce(rec_id = 'rec_id' AND device_key = 'device_key' AND lat = 'lat' AND lon = 'lon' AND time_hour = 'time_hour' AND rssi = 'rssi' AND cell_id = 'cell_id' AND note = 'note', false)
