"""Reports that label and summarise trips."""
