SELECT driver_id, surrogate_key AS driver_sk FROM driver_versions WHERE is_current
