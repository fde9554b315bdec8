-- For feeds that fit the second schema. The third wants a number where they send a text.
SELECT CASE WHEN count(trainType) OVER () > 0 THEN 2 ELSE 3 END AS schema_no,
       md5(trainNumber || departureDate || operatorUICCode) AS route_sk, version,
       seatCount, serviceNote, [event.platformSector FOR event IN timeTableRows] AS platform_sectors
FROM (
    SELECT unnest(json_transform(element, '{
        "trainNumber": "BIGINT", "departureDate": "VARCHAR", "operatorUICCode": "INT",
        "trainType": "VARCHAR", "version": "BIGINT", "seatCount": "INT", "serviceNote": "VARCHAR",
        "timeTableRows": [{"platformSector": "VARCHAR"}]}'))
    FROM ({{staged_elements}}))
