"""Jobs that apply offense codes and their editions to the incident archive."""
