(WITH seen AS $capped($input),
      listed AS (SELECT * EXCLUDE ($factors, $derived), [$factors, $derived] AS features FROM $with_features(seen))
 FROM $softmax(listed))
