-- The run schema as a JSON structure literal.
'{"trainNumber": "BIGINT", "departureDate": "VARCHAR", "operatorUICCode": "INT",
  "operatorShortCode": "VARCHAR", "trainType": "VARCHAR", "trainCategory": "VARCHAR",
  "commuterLineID": "VARCHAR", "runningCurrently": "BOOLEAN", "cancelled": "BOOLEAN",
  "version": "BIGINT", "timetableType": "VARCHAR", "timetableAcceptanceDate": "VARCHAR",
  "timeTableRows": [{
    "stationShortCode": "VARCHAR", "stationUICCode": "INT", "countryCode": "VARCHAR",
    "type": "VARCHAR", "trainStopping": "BOOLEAN", "commercialStop": "BOOLEAN",
    "commercialTrack": "VARCHAR", "cancelled": "BOOLEAN", "scheduledTime": "VARCHAR",
    "liveEstimateTime": "VARCHAR", "estimateSource": "VARCHAR", "unknownDelay": "BOOLEAN",
    "actualTime": "VARCHAR", "differenceInMinutes": "BIGINT",
    "causes": [{
      "passengerTerm": {"fi": "VARCHAR", "en": "VARCHAR", "sv": "VARCHAR"},
      "categoryCode": "VARCHAR", "categoryName": "VARCHAR", "validFrom": "VARCHAR",
      "validTo": "VARCHAR", "id": "INT", "detailedCategoryCode": "VARCHAR",
      "detailedCategoryName": "VARCHAR", "thirdCategoryCode": "VARCHAR",
      "thirdCategoryName": "VARCHAR", "description": "VARCHAR", "categoryCodeId": "INT",
      "detailedCategoryCodeId": "INT", "thirdCategoryCodeId": "INT"}],
    "trainReady": {"source": "VARCHAR", "accepted": "BOOLEAN", "timestamp": "VARCHAR"}}]}'
