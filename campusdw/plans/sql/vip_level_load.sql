SELECT vip_id, vip_level, start_time, end_time, last_modify_time, max_free, min_free, next_level, operator, dn
FROM vip_levels
