(SELECT DISTINCT *, coalesce(observed_at, received_at) AS request_time FROM live_inputs)
