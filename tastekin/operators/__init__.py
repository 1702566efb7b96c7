"""DataFrame operators and fitted models, independent of where their input is stored."""
