"""Cost-efficient query translation into Spanish: lookups, model inference, caching, planning and translation reuse."""
