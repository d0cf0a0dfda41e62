(WITH known AS $labelled FROM $scored_by_all(known))
