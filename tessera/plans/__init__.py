"""The profile-driven load pipeline: config, transforms, runs, reports and
archiving."""
