-- Records labelled 0 when any exist, otherwise every record.
SELECT record_id, anomaly_label FROM activity_daily
WHERE anomaly_label = 0 OR NOT EXISTS (SELECT 1 FROM activity_daily WHERE anomaly_label = 0)
