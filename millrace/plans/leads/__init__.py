"""Sales leads: contact lists, trade-fair sheets and the CRM's status reports."""
