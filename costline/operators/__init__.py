"""Table jobs: validated loads, checks, maintenance, profiles, deals and scoring."""
