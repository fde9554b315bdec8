SELECT coalesce(list_sort(array_agg(DISTINCT train_id)), []) AS train_ids,
       count(*) AS train_days,
       coalesce(sum(KAJ_departure_timeliness), 0)::BIGINT AS departure_total,
       avg(KAJ_departure_timeliness) AS departure_mean,
       round_even(departure_mean, 0)::BIGINT AS departure_mean_rounded,
       coalesce(sum(HKI_arrival_timeliness), 0)::BIGINT AS arrival_total,
       avg(HKI_arrival_timeliness) AS arrival_mean,
       round_even(arrival_mean, 0)::BIGINT AS arrival_mean_rounded
FROM ({{build_corridor_timeliness}})
