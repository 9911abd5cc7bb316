"""Job market reports: skill demand, careers, employers and market size estimates."""
