from searchlake.cli import main

main()
