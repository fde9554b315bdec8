SELECT route_sk, trainNumber, version, event_pos, stationShortCode, stationUICCode, countryCode,
       type, trainStopping, commercialStop, commercialTrack, cancelled,
       scheduled_at AS scheduledTime, liveEstimateTime, estimateSource, unknownDelay, actualTime,
       differenceInMinutes,
       regexp_replace(regexp_replace(to_json(causes)::VARCHAR,
           ',"\w+":null', '', 'g'), '"\w+":null,?', '', 'g') AS causes,
       trainReady
FROM ({{all_events}})
