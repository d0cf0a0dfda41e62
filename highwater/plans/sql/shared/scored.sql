(FROM $scored_by_all($input) WHERE is_current)
