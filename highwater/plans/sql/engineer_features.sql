SELECT survey_id, $derived FROM $with_features(surveys)
