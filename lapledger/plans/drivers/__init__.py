"""Tables with one row per race result, plus their refresh jobs and exploratory reports."""
