SELECT unnest(json_transform(element, '{
    "trainNumber": "BIGINT", "departureDate": "VARCHAR", "seatCount": "INT", "serviceNote": "VARCHAR",
    "timeTableRows": [{"stationShortCode": "VARCHAR", "platformSector": "VARCHAR"}]}'))
FROM ({{staged_elements}})
