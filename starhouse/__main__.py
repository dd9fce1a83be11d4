from starhouse.cli import main

main()
