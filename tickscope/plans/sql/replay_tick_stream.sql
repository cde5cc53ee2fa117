SELECT record_id, topic, kafka_partition, kafka_offset, broker_time, value FROM tick_records
