-- Every line of the handle list, exactly as typed.
SELECT seq, channel_handle FROM channel_handles
